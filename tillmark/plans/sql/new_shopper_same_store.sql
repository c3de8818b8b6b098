WITH judged AS (
    SELECT *, len([n FOR n IN cohort IF n.eff_reg_store = brand_store_code]) AS times_new FROM ${lines_with_cohort}
)
FROM ${member_split}
