WITH cells AS (
    SELECT
        row_id, source, s1.timestamp AS created, s1.tanggal_service AS completed,
        coalesce({clean(s1.plate_number_1)}, s1.plate_number) AS plate,
        coalesce({clean(s1.nama_driver_1)}, s1.nama_driver) AS rider, s1.driver_category AS category,
        s1.odo_km AS km, s1.lokasi_pool AS place, s1.mechanic_action_category AS service,
        s1.mechanic_name AS mechanic, s1.keluhan_driver AS complaint, s1.tindakan_dari_mekanik AS done,
        s1.total_biaya_perbaikan AS price,
        [s1.nama_part, s1.part_lain_1, s1.part_lain_2, s1.part_lain_3, s1.part_lain_4, s1.part_lain_5] AS spares
    FROM intake_forms WHERE source = 'S1'
    UNION ALL BY NAME
    SELECT
        row_id, source, s2.timestamp AS created, s2.tanggal AS completed, s2.plat_nomor AS plate,
        s2.odo_kilometer AS km, s2.lokasi_service AS place, s2.status_unit AS service,
        s2.nama_mekanik AS mechanic, s2.kendala_unit AS complaint,
        [
            s2.consummable_part, s2.sparepart_lain, s2.part_lain_2, s2.part_lain_3, s2.part_lain_4,
            s2.part_lain_5, s2.sparepart
        ] AS spares
    FROM intake_forms WHERE source = 'S2'
    UNION ALL BY NAME
    SELECT
        row_id, source, s3.timestamp AS created, s3.tanggal_service AS completed, s3.plate_number AS plate,
        s3.nama_driver AS rider, s3.driver_category AS category, s3.odo_km AS km, s3.lokasi_pool AS place,
        s3.mechanic_action_category AS service, s3.mechanic_name AS mechanic, s3.keluhan_driver AS complaint,
        s3.tindakan_dari_mekanik AS done,
        [
            s3.fast_moving_h5, s3.medium_moving_h5, s3.slow_moving_h5, s3.fast_moving_h3, s3.medium_moving_h3,
            s3.slow_moving_h3, s3.fast_moving_h1, s3.medium_moving_h1, s3.slow_moving_h1
        ] AS spares
    FROM intake_forms WHERE source = 'S3'
    UNION ALL BY NAME
    SELECT
        row_id, source, s4.tanggal_laporan AS created, s4.tanggal_service_di_bengkel AS completed,
        s4.plat_nomor AS plate, s4.nama_driver AS rider, s4.odo_kilometer AS km, s4.bengkel_tujuan AS place,
        'Official Partner Service' AS service, s4.kendala_unit AS complaint, [s4.nama_sparepart] AS spares,
        s4.status AS request
    FROM intake_forms WHERE source = 'S4'
    UNION ALL BY NAME
    SELECT
        row_id, source, s5.tanggal AS created, s5.plat_kendaraan_vin AS plate, 'Talvira' AS place,
        'Repo Maintenance' AS service, s5.nama_mekanik AS mechanic,
        [s5.sparepart_h3, s5.sparepart_h5, s5.sparepart_h1] AS spares
    FROM intake_forms WHERE source = 'S5'
    UNION ALL BY NAME
    SELECT
        row_id, source, s6.timestamp AS created, s6.date_bike_repair AS completed, s6.plate_number AS plate,
        'Kembora' AS place, 'Repo Maintenance' AS service, s6.checker_repair AS mechanic,
        s6.problem AS complaint, s6.repair_action AS done, [s6.sparepart_changes, s6.sparepart_name] AS spares
    FROM intake_forms WHERE source = 'S6'
    UNION ALL BY NAME
    SELECT
        row_id, source, s7.date AS created, s7.plat_number AS plate, s7.nama_driver AS rider,
        s7.driver_category AS category, s7.odo_km AS km, 'Dorvana' AS place, 'Walk-In Maintenance' AS service,
        s7.mechanic_name AS mechanic, s7.keluhan_dari_driver AS complaint, s7.tindakan_perbaikan AS done,
        [
            s7.consumable_h3, s7.consumable_h5, s7.consumable_all, s7.part_lain_1, s7.part_lain_2,
            s7.part_lain_3, s7.part_lain_4, s7.part_lain_5
        ] AS spares
    FROM intake_forms WHERE source = 'S7'
    UNION ALL BY NAME
    SELECT
        row_id, source, s8.timestamp AS created, s8.tanggal AS completed, s8.plat_kendaraan_vin AS plate,
        'Belisun' AS place, 'Walk-In Maintenance' AS service, s8.nama_mekani AS mechanic,
        s8.perbaikan_rpc AS complaint, [s8.sparepart_h3, s8.sparepart_h5, s8.all_sparepart, s8.bahan_baku] AS spares
    FROM intake_forms WHERE source = 'S8'
)
SELECT
    row_id, source, created, completed, price,
    {standard_plate(plate)} AS vehicle_license_plate,
    {digits(km)} AS odometer,
    {list_items(array_to_string(list_transform(spares, lambda cell: {clean(cell)}), ','))} AS pieces,
    {clean(rider)} AS customer_name,
    {clean(category)} AS driver_category,
    {clean(place)} AS service_location_name,
    {clean(service)} AS service_type,
    {clean(mechanic)} AS completed_by,
    {clean(complaint)} AS customer_problems,
    {clean(done)} AS action_description,
    source <> 'S4' OR (request ILIKE '%completed%' AND service_location_name IS NOT NULL) IS TRUE AS counts
FROM cells
