-- The listed tickers with bars and a usable profile.
-- uses: attach_profiles
SELECT DISTINCT ticker FROM attach_profiles
