-- Each aliquot's typed volumes, concentration, collection day and flags.
WITH typed AS (
    SELECT aliquot_id, location_id, u_alq_status,
           [u_volume_received, u_vol_remain, u_conc, u_collect_date_time] AS texts,
           list_transform(texts[:3], lambda t: CASE
               WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END) AS numbers,
           regexp_extract(u_collect_date_time, '^ *(\d\d?-[A-Za-z]{3}-)(\d\d|\d{4}) *$',
                          ['dm', 'y']) AS written,
           CASE WHEN length(written['y']) = 4 THEN ''
                WHEN written['y'] < '50' THEN '20' ELSE '19' END
               || nullif(written['y'], '0000') AS full_year,
           try_strptime(written['dm'] || full_year, '%d-%b-%Y') AS collected
    FROM aliquot JOIN aliquot_user USING (aliquot_id)
)
SELECT aliquot_id, numbers[1] AS volume_received, numbers[2] AS volume_remaining,
       numbers[3] AS concentration, collected AS collect_date_time,
       if(location_id = 426, 'Y', NULL) AS disposed_flag,
       if(coalesce(u_alq_status, '') = '' AND disposed_flag IS NULL, 'Y', NULL) AS available_flag,
       len(list_filter(texts, lambda t: t <> ''))
           > list_count(numbers) + (collected IS NOT NULL)::INTEGER AS unreadable
FROM typed
