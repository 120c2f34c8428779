SELECT * REPLACE (make_timestamp(epoch_us(churned_at)) AS churned_at) FROM customers
