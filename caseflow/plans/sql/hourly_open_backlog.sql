-- Arrivals and first closings per branch and hour, with a running difference.
WITH closed AS (
  SELECT study_fk, min(created_at) AS moment FROM study_statuses
  WHERE study_fk IS NOT NULL AND status IN ('MERGED', 'DELETED', 'COMPLETED') GROUP BY study_fk
), events AS (
  SELECT client_fk AS client_id, created_at AS moment, 1 AS arrived, 0 AS closed FROM studies
  UNION ALL
  SELECT client_fk, greatest(s.created_at, c.moment), 0, 1 FROM studies s JOIN closed c ON s.id = c.study_fk
), hours AS (
  SELECT client_id, date_trunc('hour', moment) AS hour_start, sum(arrived)::BIGINT AS arrived, sum(closed)::BIGINT AS closed
  FROM events GROUP BY ALL
)
SELECT h.client_id, b.client_name, h.hour_start, h.arrived, h.closed,
       (sum(h.arrived - h.closed) OVER (PARTITION BY h.client_id ORDER BY h.hour_start))::BIGINT AS open_at_end
FROM hours h LEFT JOIN branches b ON b.id = h.client_id
