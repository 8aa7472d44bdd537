-- uses: order_facts, zip_centroids, seller_performance, date_dimension
SELECT *
FROM (
    VALUES
        ('v_order_facts', (SELECT count(*) FROM order_facts)),
        ('v_geolocation', (SELECT count(*) FROM zip_centroids)),
        ('v_seller_performance', (SELECT count(*) FROM seller_performance)),
        ('v_date_dim', (SELECT count(*) FROM date_dimension))
) AS counts (view_name, row_count)
