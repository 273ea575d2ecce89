SELECT row_number() OVER (ORDER BY origin DESC, line_no) AS row_no,
       * EXCLUDE (origin, line_no, received_at) REPLACE (
           if(origin = 'new', 'Unknown', perceived_colour_master_name) AS perceived_colour_master_name,
           if(origin = 'new', 'Unknown', section_no) AS section_no)
FROM (FROM article_text
      QUALIFY origin = 'raw' OR article_id IS NOT NULL
              AND row_number() OVER (PARTITION BY article_id ORDER BY origin DESC, line_no) = 1)
