-- uses: first_click_arrivals, clean_clicks
SELECT * FROM first_click_arrivals ANTI JOIN clean_clicks USING (event_id)
