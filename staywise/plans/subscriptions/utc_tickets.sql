SELECT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at) FROM support_tickets
