-- Book stock, carried forward row by row.
WITH RECURSIVE days AS (
    SELECT date, store_id, product_id, opening_stock, closing_stock,
           coalesce(received_stock, 0) - quantity_sold::BIGINT AS movement,
           row_number() OVER (PARTITION BY store_id, product_id ORDER BY date) AS i
    FROM master_table_build
), book AS (
    SELECT *, greatest(opening_stock, 0)::BIGINT AS book_opening FROM days WHERE i = 1
    UNION ALL
    SELECT days.*, greatest(book.book_opening + book.movement, 0)
    FROM book JOIN days ON days.store_id = book.store_id AND days.product_id = book.product_id
                       AND days.i = book.i + 1
)
SELECT date, store_id, product_id, book_opening,
       greatest(book_opening + movement, 0) AS book_closing,
       greatest(-(book_opening + movement), 0) AS uncovered, closing_stock - book_closing AS drift
FROM book
