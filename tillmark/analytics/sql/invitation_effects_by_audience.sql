SELECT contact_route, earlier_spend > 0 AS bought_before,
       count(*) FILTER (is_invited) AS invited, count(*) FILTER (NOT is_invited) AS held_out,
       sum(if(is_invited, spend, 0))::DECIMAL(29, 2) AS invited_sales,
       sum(if(is_invited, 0, spend))::DECIMAL(29, 2) AS held_out_sales,
       avg(spend) FILTER (is_invited) - avg(spend) FILTER (NOT is_invited) AS effect,
       sqrt(var_samp(spend) FILTER (is_invited) / invited + var_samp(spend) FILTER (NOT is_invited) / held_out)
           AS standard_error,
       avg(earlier_spend) FILTER (is_invited) - avg(earlier_spend) FILTER (NOT is_invited) AS earlier_gap
FROM ${trial_outcomes}
GROUP BY 1, 2
