SELECT row_number() OVER (ORDER BY line_no) AS row_no,
       * EXCLUDE (origin, line_no, received_at, season_code)
FROM article_text WHERE origin = 'raw'
