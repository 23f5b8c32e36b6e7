-- The totals behind the whole-history centre lines.
SELECT * EXCLUDE (phase) FROM ${phase_centre_lines} WHERE phase = 'all'
