SELECT subject_id, hadm_id, careunit FROM transfers WHERE lower(rtrim(eventtype, ' ')) = 'admit'
