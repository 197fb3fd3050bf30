"""Return, signal, risk and co-movement inputs for the return model and the optimiser."""
