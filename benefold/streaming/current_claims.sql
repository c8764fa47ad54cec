-- uses: corrected_versions
SELECT * EXCLUDE (service_day) FROM corrected_versions
