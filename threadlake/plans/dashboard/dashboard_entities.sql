SELECT (row_number() OVER (ORDER BY mentions DESC, entity_text, entity_type))::INT AS place, *,
       place <= 20 AS in_chart
FROM $gold_entities
QUALIFY place <= 30
