-- uses: current_sales, parcel_vacancy
SELECT sale_id, s.parcel_id, sale_date, min(later.start_date) FILTER (later.status <> 'vacant') AS reoccupied_on,
  (reoccupied_on - sale_date)::INT AS days_to_reoccupy, max(later.start_date) AS last_observed
FROM current_sales s
JOIN parcel_vacancy v ON s.parcel_id = v.parcel_id AND v.start_date = date_trunc('quarter', sale_date)
  AND v.status = 'vacant'
JOIN parcel_vacancy later ON s.parcel_id = later.parcel_id AND later.start_date >= v.start_date
GROUP BY sale_id, s.parcel_id, sale_date
