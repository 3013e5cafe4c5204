-- uses: generation = generation_in_period, weekly_mix_stack
SELECT * FROM weekly_mix_stack
