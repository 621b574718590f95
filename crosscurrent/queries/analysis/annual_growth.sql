SELECT entity_id, yr, months_in_year, cheque_vol, cheque_yoy_pct, mobile_vol, mobile_yoy_pct FROM yearly_growth
