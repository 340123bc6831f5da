-- The request objects in their compact form. The layout of the indented form is open.
SELECT row_id,
       to_json({'ID': row_id, 'Date': week_date, 'Year': year_text, 'Week': week_text, 'Ward': ward_text,
                'Primary_Type': primary_type, 'N_change': n_change, 'N_current': n_current,
                'N_next': n_next})::VARCHAR AS row_input
FROM weekly_samples
WHERE sample_name = 'valid'
