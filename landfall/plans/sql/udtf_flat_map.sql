-- One row per word of each facility name.
SELECT report_id, unnest(string_split(facility_name, ' ')) AS word FROM staffing_reports
