-- Shared expression: the segment of rfm.
CASE WHEN rfm <= 131 THEN 'lost customers'
     WHEN rfm <= 222 THEN 'potential loyalist'
     WHEN rfm <= 312 THEN 'loyal customers'
     WHEN rfm > 312 THEN 'champions' END
