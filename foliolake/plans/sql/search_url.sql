SELECT search_id,
       'http://preprints.example/api/query?search_query='
           || replace(url_encode('all:"' || coalesce(keyword, 'LLM observability') || '"'), '%2F', '/')
           || '&max_results=' || coalesce(max_results, 3) AS url
FROM searches
