-- Topics <anything>.school_data.<table> routed to <table>; others unchanged.
SELECT topic, "partition", "offset",
       CASE WHEN regexp_full_match(topic, '(.*)\.school_data\.(.*)')
            THEN regexp_extract(topic, '^(.*)\.school_data\.(.*)$', 2) ELSE topic END AS routed_topic
FROM cdc_messages
