"""An inverted-file product quantiser (IVF-PQ) for unit vectors (Jégou, Douze and Schmid, 2011).

Each vector is assigned to the inverted list of its nearest centroid. Its residual is split into
subspaces and encoded as one byte per subspace: the index of the nearest codebook entry. The
distance from an unquantised query to an encoded vector is then a sum of table lookups.
"""

from dataclasses import dataclass

import numpy as np

SUBSPACE_WIDTH = 8
_CODEBOOK_ENTRIES = 256
_KMEANS_ITERATIONS = 6
_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class Quantizer:
    """A trained IVF-PQ quantiser.

    `centroids` has shape (n_lists, dim) and `codebooks` (n_subspaces, n_entries, SUBSPACE_WIDTH).
    """

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: list[np.ndarray], n_lists: int) -> "Quantizer":
        """Train the centroids and codebooks on a sample of vectors using k-means."""
        n_subspaces = -(
            -int(np.median([len(vector) for vector in sample])) // SUBSPACE_WIDTH
        )
        points = _resize_vectors(sample, n_subspaces * SUBSPACE_WIDTH)
        centroids = _kmeans(points, n_lists)
        residuals = _split_subspaces(
            points - centroids[_nearest_centroids(points, centroids)]
        )
        codebooks = [_kmeans(subspace, _CODEBOOK_ENTRIES) for subspace in residuals]
        return cls(centroids, np.stack(codebooks))

    def points(self, vectors: list[np.ndarray]) -> np.ndarray:
        """L2-normalise vectors, then zero-pad or truncate them to the quantiser's dimension.

        Truncation never increases a distance.
        """
        return _resize_vectors(vectors, self.centroids.shape[1])

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's inverted list id, PQ code and L2 reconstruction error."""
        list_ids = _nearest_centroids(points, self.centroids)
        residuals = _split_subspaces(points - self.centroids[list_ids])
        codes = np.stack(
            [_nearest_centroids(*pair) for pair in zip(residuals, self.codebooks)]
        )
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return list_ids, codes.T.astype(np.uint8), np.sqrt((errors**2).sum(axis=(0, 2)))

    def lists_within(
        self, points: np.ndarray, list_ids: np.ndarray, radius: float
    ) -> np.ndarray:
        """Return an (n_points, n_lists) mask of the inverted lists to probe.

        A list is selected if its boundary with the point's own list is within `radius` of the point.
        """
        sq_distances = _squared_distances(points, self.centroids)
        margins = sq_distances - sq_distances[np.arange(len(points)), list_ids, None]
        centroid_sq_distances = _squared_distances(
            self.centroids[list_ids], self.centroids
        )
        return margins <= 2 * radius * np.sqrt(centroid_sq_distances.clip(min=0))

    def coded_distances(
        self, codes: np.ndarray, queries: np.ndarray, list_id: int
    ) -> np.ndarray:
        """Return the (n_codes, n_queries) squared distances between encoded vectors and queries."""
        residuals = _split_subspaces(queries - self.centroids[list_id])
        sq_distances = np.zeros((len(codes), len(queries)))
        for codebook, residual, entries in zip(self.codebooks, residuals, codes.T):
            sq_distances += _squared_distances(codebook, residual)[entries]
        return sq_distances


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero vectors of any magnitude along the last axis, in double precision."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(axis=-1, keepdims=True))


def _resize_vectors(vectors: list[np.ndarray], dim: int) -> np.ndarray:
    points = np.zeros((len(vectors), dim))
    for point, vector in zip(points, vectors):
        point[: len(vector)] = l2_normalise(vector)[:dim]
    return points


def _split_subspaces(points: np.ndarray) -> np.ndarray:
    return points.reshape(len(points), -1, SUBSPACE_WIDTH).transpose(1, 0, 2)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.split(points, range(_ROWS_PER_BATCH, len(points), _ROWS_PER_BATCH))
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit k-means centroids, initialised from the first points. Assumes `points` is shuffled."""
    centroids = points[:n_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        counts = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T], axis=1
        )
        np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids
