SELECT file_id, line_number, ticker, reason, line FROM $quote_file_lines WHERE reason IS NOT NULL
