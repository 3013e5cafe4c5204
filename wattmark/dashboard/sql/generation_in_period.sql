-- The current generation rows of the default period.
-- uses: current_generation
SELECT * FROM current_generation WHERE local_date BETWEEN DATE '2023-03-15' AND DATE '2024-10-17'
