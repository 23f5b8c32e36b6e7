-- The totals behind the centre lines of the two phases.
SELECT * FROM ${phase_centre_lines} WHERE phase <> 'all'
