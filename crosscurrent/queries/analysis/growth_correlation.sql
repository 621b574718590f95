WITH months AS (
    SELECT entity_id, year(period) * 12 + month(period) AS m,
           (sum(cheque_volume) * 1000000)::HUGEINT AS cheque, (sum(mobile_volume) * 1000000)::HUGEINT AS mobile
    FROM payments
    GROUP BY ALL
    HAVING sum(cheque_volume) > 0 AND sum(mobile_volume) > 0
), logs AS (
    SELECT this.entity_id, ln(this.cheque) AS x, ln(this.mobile) AS y,
           ln(this.cheque / earlier.cheque) AS dx, ln(this.mobile / earlier.mobile) AS dy
    FROM months this LEFT JOIN months earlier ON earlier.entity_id = this.entity_id AND earlier.m = this.m - 12
)
SELECT entity_id, count(*) AS n_months,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS level_corr,
       count(dx) AS n_changes,
       CASE WHEN count(dx) >= 12 AND min(dx) < max(dx) AND min(dy) < max(dy) THEN corr(dx, dy) END AS change_corr
FROM logs
GROUP BY entity_id
HAVING count(*) >= 12
