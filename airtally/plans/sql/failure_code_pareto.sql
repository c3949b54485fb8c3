SELECT kind, province, result_code, count(*) AS fail_count,
       row_number() OVER ranking::INT AS place,
       count(*) / sum(count(*)) OVER whole AS share,
       sum(count(*)) OVER ranking / sum(count(*)) OVER whole AS cumulative_share
FROM log_valid JOIN lookup USING (province_code)
WHERE NOT ok
GROUP BY kind, province, result_code
WINDOW whole AS (PARTITION BY kind, province),
       ranking AS (PARTITION BY kind, province ORDER BY count(*) DESC, result_code NULLS LAST)
