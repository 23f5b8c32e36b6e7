-- The whole-history limits beside the denominators that set them.
SELECT level, org_name, org_code, mid_name, top_name, snapshot_date, denominator,
       pbar2 AS pbar, ucl2 AS ucl, lcl2 AS lcl
FROM ${p_chart}
