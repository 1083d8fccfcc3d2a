SELECT * FROM $gold_entities
WHERE entity_type IN ('ORG', 'PRODUCT', 'PERSON')
ORDER BY mentions DESC, entity_text, entity_type
LIMIT 15
