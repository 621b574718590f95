SELECT entity_id, yr, cheque_avg_baht, mobile_avg_baht FROM yearly_tickets
