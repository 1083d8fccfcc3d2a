SELECT entity_type, sum(mentions)::BIGINT AS mentions FROM $gold_entities GROUP BY entity_type
