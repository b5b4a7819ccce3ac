SELECT kafka_partition, kafka_offset, msg_value FROM {{decoded_messages}} WHERE trade_id IS NULL
