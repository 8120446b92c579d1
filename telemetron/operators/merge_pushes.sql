-- Gateway state: per process and family, the samples of the latest push holding it.
WITH latest AS (SELECT process_id, family, MAX(push_seq) AS push_seq FROM jvm_samples GROUP BY process_id, family)
SELECT s.process_id, s.family, s.name, s.label_value, s.value, s.push_seq
FROM jvm_samples s JOIN latest USING (process_id, family, push_seq)
