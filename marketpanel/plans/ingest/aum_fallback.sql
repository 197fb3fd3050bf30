-- The size in every usable profile.
-- uses: profile_snapshots
SELECT ticker, fetched_at, aum FROM profile_snapshots
