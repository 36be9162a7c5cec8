-- uses: segment_measures
SELECT * EXCLUDE (by_region) FROM segment_measures WHERE by_region AND sort_position <= 500
