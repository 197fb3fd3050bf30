-- Sector and yield of every usable profile.
-- uses: profile_snapshots
SELECT ticker, fetched_at, sector, div_yield FROM profile_snapshots
