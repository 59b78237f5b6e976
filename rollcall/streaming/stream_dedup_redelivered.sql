-- One row per (topic, partition, offset); copies are identical.
SELECT DISTINCT topic, "partition", "offset", "key", "value", "timestamp" FROM cdc_messages
