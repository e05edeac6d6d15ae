WITH claims AS (FROM edits WHERE op <> 'delete'),
pairs AS (
    SELECT a.change_id AS change_a, b.change_id AS change_b, a.site_id AS site_a, b.site_id AS site_b,
           a.lon AS lon1, a.lat AS lat1, b.lon AS lon2, b.lat AS lat2
    FROM claims a JOIN claims b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
    WHERE change_a < change_b AND site_a <> site_b AND abs(epoch_us(a.changed_at) - epoch_us(b.changed_at)) <= 86400000000
)
SELECT change_a, change_b, site_a, site_b, metres AS distance_m FROM ($geodesic) WHERE metres <= 50
