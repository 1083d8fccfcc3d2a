SELECT * EXCLUDE (source) FROM $domain_tallies WHERE source = 'bronze'
