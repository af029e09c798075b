-- uses: reportable
-- uses: member_listings
SELECT r.*, m.group_name, m.ref_date IS NOT NULL AS is_listed
FROM reportable r
LEFT JOIN member_listings m
  ON m.ref_date = r.business_date AND m.house = r.house AND m.firm_id = r.firm_id
WHERE on_month_end
