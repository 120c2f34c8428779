SELECT invoice_id, min(invoice_id) OVER (PARTITION BY subscription_id, invoice_date, total_usd) AS original_invoice_id,
       subscription_id, invoice_date, total_usd
FROM billing_invoices
WHERE subscription_id IS NOT NULL AND invoice_date IS NOT NULL AND total_usd > 0
QUALIFY invoice_id != original_invoice_id
