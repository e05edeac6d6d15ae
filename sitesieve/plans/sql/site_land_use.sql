SELECT id AS site_id, coalesce(parcels, 0) AS parcels, parcel_id, land_use FROM sites LEFT JOIN land_uses USING (id)
