SELECT topic, src_partition, src_offset, sent_at, msg_value,
       CASE WHEN msg_value IS NULL THEN 'no_value'
            WHEN is_object THEN 'bad_id'
            ELSE 'not_an_object' END AS reason
FROM $parsed_records
WHERE topic IN ('stories', 'comments') AND id IS NULL
