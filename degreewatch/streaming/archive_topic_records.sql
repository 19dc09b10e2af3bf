SELECT DISTINCT * FROM topic_records
