-- uses: category_performance
SELECT row_number() OVER (ORDER BY revenue DESC, main_category NULLS LAST)::INT AS position, *
FROM category_performance
QUALIFY position <= 10
