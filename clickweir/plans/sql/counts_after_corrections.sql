-- uses: window_counts_job
SELECT * FROM window_counts_job
