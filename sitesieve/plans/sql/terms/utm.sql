-- The rows of "unprojected" with the easting and northing of (lon, lat) around "meridian", without false northing.
SELECT *,
       500000 + scale * (eta + list_sum([alpha[j] * cos(2 * j * xi) * sinh(2 * j * eta) FOR j IN [1, 2, 3, 4]])) AS easting,
       scale * (xi + list_sum([alpha[j] * sin(2 * j * xi) * cosh(2 * j * eta) FOR j IN [1, 2, 3, 4]])) AS northing
FROM (
    SELECT *, 0.9996 * 6367449.145823415::DOUBLE AS scale, 0.08181919084262149::DOUBLE AS e,
           [8.377318206244698e-4, 7.608527773572307e-7, 1.197645503329453e-9, 2.429170607201359e-12] AS alpha,
           sinh(asinh(tan(radians(lat))) - e * atanh(e * sin(radians(lat)))) AS t, radians(lon - meridian) AS turn,
           atan2(t, cos(turn)) AS xi, asinh(sin(turn) / sqrt(t * t + cos(turn) ** 2)) AS eta
    FROM unprojected
)
