SELECT entity_id, period, cheque_idx, mobile_idx FROM volume_indexes
