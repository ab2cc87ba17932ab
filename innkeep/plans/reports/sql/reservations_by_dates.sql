-- uses: stays
SELECT * FROM stays WHERE arrival = '2023-10-06' AND departure = '2023-10-25'
