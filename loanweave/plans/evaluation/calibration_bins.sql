SELECT score_name, len([k FOR k IN range(1, 10) IF score > k / 10])::INT AS bin,
       count(*) AS n_rows, avg(score) AS mean_score, avg(target) AS observed_rate,
       if(mean_score = 0, 'infinity'::DOUBLE, observed_rate / mean_score) AS observed_ratio,
       observed_ratio < 0.5 OR observed_ratio > 2 AS is_off
FROM {{backtest_cells}}
GROUP BY score_name, bin
