-- Each ticker's newest usable profile.
-- uses: profile_snapshots
SELECT * FROM profile_snapshots
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY ticker)
