-- needs: checked_observations
SELECT * EXCLUDE (load_name, oversized, reasons) FROM checked_observations WHERE reasons = ''
