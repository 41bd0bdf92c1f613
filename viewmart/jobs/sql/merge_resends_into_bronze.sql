{{ corrected_records }}
