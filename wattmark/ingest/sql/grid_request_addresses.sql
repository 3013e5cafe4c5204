-- uses: runs = all_runs, request_plan
SELECT format('https://grid.example/{}/{}?start_date={}&end_date={}&time_trunc=day', zone_id,
              endpoint, replace(start_param, ':', '%3A'), replace(end_param, ':', '%3A')) AS address,
       zone_id, feed, count(*) AS request_count
FROM request_plan JOIN runs USING (run_id)
WHERE feed <> 'weather' GROUP BY ALL
