-- The data rows of the category sheets with their dates.
SELECT *,
    try_cast(regexp_extract(cells[1], '^[ \xA0]*(\d+)[ \xA0]*$', 1) AS INT) AS serial,
    DATE '1899-12-30' + if(serial <= 2958465, serial, NULL) AS day
FROM raw_cpi_detail
WHERE row_no > 10
