-- Open pipeline by account region; an absent account or NULL region is the NULL group.
WITH acc AS (SELECT DISTINCT account_id, region FROM accounts)
SELECT a.region,
       coalesce(sum(d.realized_price) FILTER (WHERE d.deal_stage = 'open'), 0)::DECIMAL(24,2) AS open_pipeline,
       coalesce(sum(d.realized_price * d.win_probability) FILTER (WHERE d.deal_stage = 'open'), 0)::DECIMAL(30,6) AS weighted_pipeline,
       avg(d.win_probability::DOUBLE) FILTER (WHERE d.deal_stage = 'open') AS avg_win_probability,
       coalesce(sum(d.realized_price) FILTER (WHERE d.deal_stage = 'closed_won'), 0)::DECIMAL(24,2) AS booked_acv,
       coalesce(sum(d.realized_price) FILTER (WHERE d.deal_stage = 'open'), 0)::DOUBLE
           / nullif(coalesce(sum(d.realized_price) FILTER (WHERE d.deal_stage = 'closed_won'), 0), 0) AS pipeline_coverage,
       (coalesce(sum(d.realized_price) FILTER (WHERE d.deal_stage = 'closed_won'), 0)
           + coalesce(sum(d.realized_price * d.win_probability) FILTER (WHERE d.deal_stage = 'open'), 0))::DECIMAL(30,6) AS forecast_acv
FROM deals d LEFT JOIN acc a USING (account_id)
GROUP BY a.region
