-- uses: hyphen_unwrap
SELECT cv_id,
       text.regexp_replace('[^\t-\r\x1c-\x1f\x85\pZ]+@[^\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g')
           .regexp_replace('https?://[^\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g')
           .regexp_replace('\+?\p{Nd}[\p{Nd}\-\t-\r\x1c-\x1f\x85\pZ()]{6,}\p{Nd}', ' ', 'g') AS text
FROM hyphen_unwrap
