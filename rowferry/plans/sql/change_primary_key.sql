SELECT owner_id, book, entry_no,
       nullif(
           translate(trim(book, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           ''
       ) AS book_code,
       if(
           row_number() OVER (
               PARTITION BY owner_id, book_code, entry_no ORDER BY book NULLS FIRST
           ) = 1,
           'APPLIED',
           'DUPLICATE_KEY'
       ) AS outcome
FROM source_entries
