-- Past rides with their service tier.
SELECT ride_history.*, coalesce(service_tier, 'Other') AS service_tier
FROM ride_history
LEFT JOIN car_classes USING (name)
