-- The exported training log reads back as landed, repeated rows included.
SELECT * FROM training_log
