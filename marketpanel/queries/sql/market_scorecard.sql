-- uses: scorecards_by_year
SELECT * EXCLUDE (as_of_year) FROM scorecards_by_year QUALIFY as_of_year = max(as_of_year) OVER ()
