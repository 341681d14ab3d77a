WITH named AS (
    SELECT *, count(DISTINCT instrument_id) OVER (PARTITION BY instrument_name) AS name_holders FROM ux_items
)
SELECT instrument_id,
       CASE WHEN count(DISTINCT (instrument_name, instrument_version, description, scale_min, scale_max)) > 1
                THEN 'inconsistent'
            WHEN max(length(instrument_name)) > 64 THEN 'name_too_long'
            WHEN max(name_holders) > 1 THEN 'name_taken'
            WHEN bool_or(scale_min >= scale_max) THEN 'bad_scale'
            WHEN min(item_pos) < 1 OR count(DISTINCT item_pos) < count(*) OR count(item_text) < count(*)
                OR max(length(subscale)) > 64 THEN 'bad_item'
            ELSE 'registered' END AS status,
       CASE WHEN status = 'registered' THEN count(*) ELSE 0 END AS items_stored,
       CASE WHEN status = 'registered' THEN count(DISTINCT subscale) ELSE 0 END AS subscales_stored
FROM named
GROUP BY instrument_id
