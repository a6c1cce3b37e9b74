-- Lines of the offence files, as delivered.
SELECT source_file, line_no, line FROM offence_lines
