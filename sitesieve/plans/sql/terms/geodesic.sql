-- The rows of "pairs" with the metres between (lon1, lat1) and (lon2, lat2), by Vincenty's iteration.
SELECT * FROM (
    WITH RECURSIVE iteration AS (
        SELECT pairs AS pair, 0 AS step, 1 / 298.257223563::DOUBLE AS f,
               atan((1 - f) * tan(radians(lat1))) AS u1, atan((1 - f) * tan(radians(lat2))) AS u2,
               radians(least(abs(lon2 - lon1), 360 - abs(lon2 - lon1))) AS apart, apart AS turn, NULL::DOUBLE AS metres
        FROM pairs
        UNION ALL
        SELECT pair, step + 1, f, u1, u2, apart,
               apart + (1 - c) * f * sin_a * (arc + c * sin_s * (mid + c * cos_s * (2 * mid ** 2 - 1))),
               6378137 * (1 - f) * a * (arc - b * sin_s * (mid + b / 4 * (
                   cos_s * (2 * mid ** 2 - 1) - b / 6 * mid * (4 * sin_s ** 2 - 3) * (4 * mid ** 2 - 3))))
        FROM (
            SELECT *, coalesce(cos_s - 2 * sin(u1) * sin(u2) / nullif(cos_sq, 0), 0) AS mid,
                   f / 16 * cos_sq * (4 + f * (4 - 3 * cos_sq)) AS c, cos_sq * (1 / (1 - f) ** 2 - 1) AS u,
                   1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u))) AS a,
                   u / 1024 * (256 + u * (-128 + u * (74 - 47 * u))) AS b
            FROM (
                SELECT *,
                       sqrt((cos(u2) * sin(turn)) ** 2 + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(turn)) ** 2) AS sin_s,
                       sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(turn) AS cos_s, atan2(sin_s, cos_s) AS arc,
                       coalesce(cos(u1) * cos(u2) * sin(turn) / nullif(sin_s, 0), 0) AS sin_a, 1 - sin_a ** 2 AS cos_sq
                FROM iteration WHERE step < 7
            )
        )
    )
    SELECT pair.*, metres FROM iteration WHERE step = 7
)
