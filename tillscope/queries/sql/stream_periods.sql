-- uses: periods_view
SELECT * FROM periods_view
