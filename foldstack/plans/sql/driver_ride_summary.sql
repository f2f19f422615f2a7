-- Ride cost summary per driver over all rides.
SELECT user_id, count(*) AS n_rides, min(ride_cost) AS min_cost, sum(ride_cost) AS sum_cost, avg(ride_cost) AS mean_cost
FROM rides_info GROUP BY user_id
