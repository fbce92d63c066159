SELECT DISTINCT * FROM inputevents
